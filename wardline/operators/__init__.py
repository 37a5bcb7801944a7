"""DataFrame-to-DataFrame operators: cleaning, key checks, report sections and profiles."""
