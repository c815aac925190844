"""Named analyses, reports and dashboard datasets over the clinic tables."""
