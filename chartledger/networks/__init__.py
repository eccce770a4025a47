"""Network analysis of artists, tracks and storefronts: pairs, groups and influence."""
