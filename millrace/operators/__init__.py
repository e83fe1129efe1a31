"""Feed-agnostic DataFrame operators and fitted transforms."""
