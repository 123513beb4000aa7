"""DataFrame-to-DataFrame operators of the warehouse refresh and its audits."""
