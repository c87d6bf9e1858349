"""DataFrame-to-DataFrame steps of the post, airing, matching, account and dashboard jobs."""
