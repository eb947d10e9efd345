"""Load deliveries into staging and transform staging tables into the star schema."""
