"""Business rules as Spark Column expressions (JVM-side, inside codegen)."""
