"""Reads and writes: tables, observations store, service responses, prediction log, model store."""
