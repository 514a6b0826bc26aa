"""Writers for projections, reports, quarantined rows and tables upserted by key."""
