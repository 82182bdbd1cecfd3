"""Column helpers: strict JSON verdicts, typed JSON members, IP ranges, time math."""
