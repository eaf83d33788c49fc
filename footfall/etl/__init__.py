"""The batch pipeline: landing, raw stage, cleaning, star schema and report."""
