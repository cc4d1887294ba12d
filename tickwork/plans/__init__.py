"""Composed plans: the named reports and jobs a data team runs, each a function
of ``(spark, root)`` where ``root`` is the folder holding the input tables."""
