"""Readers and writers for captures, attack lists, stages and stores."""
