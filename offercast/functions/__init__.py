"""Native column expressions that run in the JVM and return null for invalid values."""
