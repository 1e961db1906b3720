"""Account-level analytics: positions, gains, risk and trading activity."""
