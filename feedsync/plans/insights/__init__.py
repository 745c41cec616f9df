"""Analytics jobs for choosing a campaign's audience, topics and timing."""
