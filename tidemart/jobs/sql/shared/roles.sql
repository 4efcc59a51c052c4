SELECT unnest(['reader', 'analyst', 'developer', 'admin']) AS role
