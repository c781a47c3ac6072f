"""Column-expression builders; everything here runs inside the JVM."""
