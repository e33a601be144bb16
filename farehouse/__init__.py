"""Load ride bookings from CSV deliveries into a typed table and a star schema via string-typed staging."""
