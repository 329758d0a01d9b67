"""Tables maintained incrementally with Structured Streaming.

Devices sync days or weeks late, so flows use no watermarks and never drop late data. Each flow
produces the same result as its batch job, regardless of arrival order or micro-batch boundaries.
Flows keep all state in their own tables rather than in Spark's state store.
"""
