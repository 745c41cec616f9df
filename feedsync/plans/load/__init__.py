"""Jobs that turn notices into contacts and opportunities and load them into the CRM."""
