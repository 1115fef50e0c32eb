"""DataFrame-to-DataFrame operators over flights, airports, carriers and messages."""
