"""Pipeline operators: decode, stages as ordered steps, routing policies,
records out, guarded user functions and skew-safe ordered scans."""
