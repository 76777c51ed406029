"""DataFrame transformations: cleaning, the star join, marts, reports, audits."""
