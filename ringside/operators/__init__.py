"""Domain-agnostic DataFrame operators that compose with ``DataFrame.transform``."""
