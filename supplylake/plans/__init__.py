"""Pipeline jobs that read stored data, apply operators, write to the lake and record their runs."""
