"""Column expressions. All except the Avro decoder run in the JVM, and none depends on ANSI mode."""
