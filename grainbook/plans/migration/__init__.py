"""Jobs that migrate the database and keep the target in sync until cutover."""
