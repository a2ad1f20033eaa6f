"""Column expressions that use only built-in Spark functions and run in the JVM.

Results do not depend on the session time zone or ANSI mode: unparseable input becomes null.
"""
