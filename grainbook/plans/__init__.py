"""Batch jobs, organized into one package per business domain.

A job is a function of ``(spark, source)``, where ``source`` is the source table directory or an ``Inputs``. Jobs that
write also take ``target``, the output table directory; if it is omitted, they do a trial run in a new scratch
directory. The DataFrame transformations that make up each job are defined alongside it.
"""
