"""The analyses: one function per question, each returning a lazy DataFrame.

Every public analysis takes ``(spark, source, ...)`` where ``source`` is the
folder of the raw export or a :class:`~emporia.sources.tables.Tables` already
loaded.
"""
