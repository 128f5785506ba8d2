"""DataFrame transformations that do not reference tables or depend on the current time."""
