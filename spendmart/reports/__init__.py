"""Dashboard and finance reports built on the star schema."""
