"""Storage on the cluster's shared file system: file utilities, intermediate tables and batch-updated tables."""
