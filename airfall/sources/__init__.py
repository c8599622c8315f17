"""Readers for accident lines, the accident message feed and the keyed result store."""
