"""Column expressions built only from Spark functions, so that they run inside the JVM."""
