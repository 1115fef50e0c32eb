"""Readers: files of the lake's zones and message topics."""
