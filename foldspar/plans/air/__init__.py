"""Air quality: satellite features, feature screening and particulate matter regression."""
