"""Durable state on the cluster's file system: scratch space, journals and validated tables."""
