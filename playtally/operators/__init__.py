"""DataFrame operators shared by reports and jobs. All are skew-safe: no hot key is sent to a single task."""
