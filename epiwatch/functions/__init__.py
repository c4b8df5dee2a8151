"""Column expressions: strict JSON fields, location keys, lexicons, time buckets and ordered scans."""
