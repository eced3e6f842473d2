"""Readers and writers for delivered files, extracts, the lake and its run log."""
