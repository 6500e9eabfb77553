"""DataFrame-to-DataFrame operators, grouped by the table they mostly work on."""
