"""Column expressions. None of them shuffles or leaves the JVM."""
