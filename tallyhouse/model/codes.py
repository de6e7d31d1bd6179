"""Reference data for the store's lookup tables."""

# Maps each lookup table to its codes and their descriptions.
LOOKUPS: dict[str, dict[str, str]] = {
    "role_types": {
        "buyer": "Submits tasks",
        "provider": "Offers nodes",
        "admin": "Runs the service",
    },
    "node_statuses": {
        "online": "Free for new jobs",
        "offline": "Cannot be reached",
        "busy": "Occupied by jobs",
    },
    "task_statuses": {
        "created": "No job has started",
        "running": "Some job is under way",
        "completed": "Every job has succeeded",
        "failed": "Some job has failed",
    },
    "job_statuses": {
        "queued": "Waits for a node",
        "running": "Under way",
        "failed": "Ended with an error",
        "completed": "Ended without an error",
    },
    "validation_statuses": {
        "valid": "The result was accepted",
        "invalid": "The result was refused",
    },
    "transaction_types": {
        "debit": "A charge to the account",
        "credit": "A top-up of the account",
    },
    "payout_statuses": {
        "pending": "Owed to the provider",
        "paid": "Sent to the provider",
    },
}
