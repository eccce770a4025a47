"""Chart history analytics. Results are derived from placements, so duplicate loads do not affect them."""
