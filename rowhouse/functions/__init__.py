"""Column expressions. Every function maps ``Column -> Column`` and runs inside the JVM."""
