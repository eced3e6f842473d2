"""Scalar expression builders that use only Spark's built-in functions.

Each takes and returns Spark SQL expression strings. Strings need no session, so rules can be declared as constants,
and a whole expression reaches the JVM in one call, whereas ``Column`` objects need several per operator. Only declared
names, numbers and dates are interpolated; any other value goes through ``lit`` or ``quoted``.
"""
