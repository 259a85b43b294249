"""End-to-end jobs that chain readers, operators, gates and writers."""
