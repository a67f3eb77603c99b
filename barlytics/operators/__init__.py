"""DataFrame operators on bars, sessions, options and series."""
