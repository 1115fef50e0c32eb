"""Writers: the lake's zone tables, raw landing files and message topics."""
