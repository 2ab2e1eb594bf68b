"""Column functions that stay in the JVM: text, currency, keyed seeded draws, fingerprints, UTC times."""
