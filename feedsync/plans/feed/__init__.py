"""Jobs that decode, search and maintain the feed's notices."""
