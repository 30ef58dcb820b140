"""Reports that span several prediction tasks."""
