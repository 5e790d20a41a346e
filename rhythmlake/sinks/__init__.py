"""Writers: idempotent table writes, alert table, message publishing."""
