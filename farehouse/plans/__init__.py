"""Jobs that build and maintain the lakehouse. Each is safe to rerun or restart from the beginning."""
