"""Column expressions over N-Triples terms: kinds, prefixes, language tags, datatypes, escapes, hosts."""
