"""Column expressions: pure builders of Spark `Column`s, evaluated in the JVM."""
