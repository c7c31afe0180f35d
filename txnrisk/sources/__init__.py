"""Readers and writers: tables, raw CSV drops, JSON requests and stored models."""
