"""Reports on app installs."""
