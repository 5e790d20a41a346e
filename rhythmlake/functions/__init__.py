"""Column expressions (JVM-side, codegen-friendly) and symbol tables."""
