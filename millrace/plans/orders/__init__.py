"""Customer orders: one JSON message for every order of a known customer."""
