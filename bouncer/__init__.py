"""bouncer: record pipelines on Spark that turn bad records into routed dead letters.

Subpackages: ``sources`` (envelope readers and record sinks), ``functions``
(column expressions), ``operators`` (steps, stages, routing, records out),
``plans`` (the delivery job and the jobs around it) and ``streaming``.
"""
