"""Read-only analyses of the staged charts and the stored dimensions."""
