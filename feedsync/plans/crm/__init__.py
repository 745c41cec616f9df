"""Jobs that validate and repair existing CRM records."""
