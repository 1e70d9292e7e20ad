"""What the library needs from the cluster: a session, shared storage and Python workers."""
