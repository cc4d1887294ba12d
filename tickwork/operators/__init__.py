"""DataFrame -> DataFrame operators. None of them writes or triggers an action,
except the size check in ``joins`` that decides whether a side is broadcast."""
