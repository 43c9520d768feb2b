"""Column expressions. All are Spark built-ins, so they stay in the JVM and work on streams.

Arguments are column names or SQL expressions. Each function passes Spark a single SQL expression,
because a stream rebuilds its plans for every micro-batch and each ``Column`` operation would cost
several calls into the JVM.
"""
